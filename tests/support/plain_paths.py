"""Reference control-flow analysis that explores every execution path of a small function, state by state."""

import ast


class Paths:
    """Find reaching definitions and unreachable lines.

    A state maps each variable to the line that last assigned it. Any statement may raise before it runs.
    """

    def __init__(self, program: str):
        function = ast.parse(program).body[0]
        self.flows, self._reached = set(), {function}
        self._block(function.body, frozenset())
        statements = {node for node in ast.walk(function) if isinstance(node, ast.stmt)}
        self.dead_lines = sorted(node.lineno for node in statements - self._reached)

    def _block(self, statements, state):
        """Return every possible (exit kind, state) outcome of executing the statements."""
        outcomes = {("next", state)}
        for statement in statements:
            outcomes = self._after(
                outcomes,
                "next",
                lambda s: self._statement(statement, s) | {("Raise", s)},
            )
        return outcomes

    @staticmethod
    def _after(outcomes, exit_kind, continuation):
        return set().union(
            *(
                continuation(state) if kind == exit_kind else {(kind, state)}
                for kind, state in outcomes
            )
        )

    def _statement(self, node, state):
        self._reached.add(node)
        match node:
            case ast.Assign(targets=[ast.Name(id=name)]):
                return {
                    ("next", frozenset((dict(state) | {name: node.lineno}).items()))
                }
            case ast.Expr(value=ast.Call(args=[ast.Name(id=name), _])):
                self.flows.add((dict(state)[name], node.lineno))
                return {("next", state)}
            case ast.If():
                return self._block(node.body, state) | self._block(node.orelse, state)
            case ast.With():
                return self._after(
                    self._block(node.body, state),
                    "Raise",
                    lambda s: {("next", s), ("Raise", s)},
                )
            case ast.While():
                return self._loop(node, state)
            case ast.Try():
                return self._try(node, state)
        return {(type(node).__name__, state)}

    def _loop(self, node, state):
        entry_states, outcomes = [state], set()
        for entry_state in entry_states:
            outcomes |= self._block(node.orelse, entry_state)
            for exit_kind, exit_state in self._block(node.body, entry_state):
                if exit_kind not in ("next", "Continue"):
                    outcomes.add(
                        ("next" if exit_kind == "Break" else exit_kind, exit_state)
                    )
                elif exit_state not in entry_states:
                    entry_states.append(exit_state)
        return outcomes

    def _try(self, node, state):
        outcomes = set()
        for exit_kind, exit_state in self._block(node.body, state):
            outcomes |= (
                self._block(node.orelse, exit_state)
                if exit_kind == "next"
                else {(exit_kind, exit_state)}
            )
            for handler in node.handlers * (exit_kind == "Raise"):
                outcomes |= self._block(handler.body, exit_state)
        return {
            (
                exit_kind if finally_exit_kind == "next" else finally_exit_kind,
                final_state,
            )
            for exit_kind, exit_state in outcomes
            for finally_exit_kind, final_state in self._block(
                node.finalbody, exit_state
            )
        }

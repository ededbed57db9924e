"""SQL predicates and expressions that classify AST rows by their role in the graph."""

from codeloom.functions.sql import is_one_of

FUNCTION_TYPES = ("FunctionDef", "AsyncFunctionDef")
# Statement types with an edge to the first statement of their body in the simplified control flow graph.
ENTERED_TYPES = ("If", "For", "While", "With", "Try", "FunctionDef", "AsyncFunctionDef")
BLOCK_FIELDS = ("body", "orelse", "finalbody")
DYNAMIC_CALLEE = "<dynamic>"

IS_FUNCTION = is_one_of("node_type", FUNCTION_TYPES)
IS_METHOD = f"({IS_FUNCTION} AND parent_type = 'ClassDef')"

# Exclude Lambda and IfExp: they use the same field names for a single expression rather than a block.
IS_STATEMENT = f"({is_one_of('field_name', BLOCK_FIELDS)} AND parent_type NOT IN ('Lambda', 'IfExp'))"
FOLLOWS_STATEMENT = f"({IS_STATEMENT} AND sibling_index > 0)"
IS_BODY_ENTRY = f"(field_name = 'body' AND sibling_index = 0 AND {is_one_of('parent_type', ENTERED_TYPES)})"

IS_DEFINITION = "(node_type = 'arg' OR node_type = 'Name' AND qualifier = 'Store')"
IS_USE = "(node_type = 'Name' AND qualifier = 'Load')"

# The callee expression of a Call node, and its name.
IS_CALLED = "field_name = 'func'"
CALLEE = f"if(node_type IN ('Name', 'Attribute'), node_label, '{DYNAMIC_CALLEE}')"

IS_IMPORT = "node_type = 'alias'"
IMPORT_NAME = "concat_ws('.', trim(LEADING '.' FROM qualifier), node_label)"
# The name that a definition, import or pattern binds in its scope.
BOUND_NAME = "coalesce(import_alias, substring_index(node_label, '.', 1))"

_FROM_MODULE = "trim(LEADING '.' FROM qualifier)"
_BASE_PACKAGE_DEPTH = (
    f"size(split(rel_path, '/')) - (length(qualifier) - length({_FROM_MODULE}))"
)
# The absolute name of an alias's source module; null if a relative import does not resolve below the root.
IMPORTED_FROM = f"""CASE WHEN qualifier = {_FROM_MODULE} THEN qualifier WHEN {_BASE_PACKAGE_DEPTH} > 0 THEN concat_ws('.',
    replace(substring_index(rel_path, '/', {_BASE_PACKAGE_DEPTH}), '/', '.'), nullif({_FROM_MODULE}, '')) END"""
# The fully qualified name of the module or symbol that an alias binds.
IMPORTED_NAME = f"""CASE WHEN qualifier IS NOT NULL THEN concat({IMPORTED_FROM}, '.', node_label)
    WHEN import_alias IS NULL THEN {BOUND_NAME} ELSE node_label END"""

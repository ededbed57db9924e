"""Static analyses over the code property graph.

Analyses of the stored graph read it as is, including all generations; duplicate rows count once.
"""

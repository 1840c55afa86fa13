"""Small statistical models built from grouped aggregates.

Iterative models first materialize counts and sums, then iterate on those aggregates. Only sigma
clipping rescans the table, and only if a group has millions of distinct values.
"""

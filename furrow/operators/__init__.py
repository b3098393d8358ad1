"""DataFrame transformations that perform no I/O.

The modules here are domain-agnostic; those in `sales` and `sensors` build on them.
Columns whose names start with an underscore are temporary.
"""

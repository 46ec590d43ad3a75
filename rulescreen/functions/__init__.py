"""Column expression builders that take and return Spark SQL strings.

A SQL string is sent to the JVM in a single call, whereas a ``Column`` tree costs several calls per node.
Use ``sql.aliased_exprs`` to convert expressions to columns.
"""

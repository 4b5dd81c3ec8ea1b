"""Column expressions. Nothing here reads, shuffles or writes data.

Building an expression costs one JVM call per node. Expressions are immutable, so the large ones
used by every job and micro-batch are built once and cached.
"""

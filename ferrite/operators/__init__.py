"""DataFrame -> DataFrame transforms, one module per workload.

Transforms run no action. Most work on streaming frames as well as batch
frames; those that need a global order or a limit say so.
"""

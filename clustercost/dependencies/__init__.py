"""Analysis of workflows, the connected components of the job dependency graph.

Dependency chains can be hundreds of jobs long, so traversing them with one join per hop would take
hundreds of shuffles. Instead, workflows are first identified in a few passes of graph contraction.
Those within a size limit are then traversed in memory, many per task. Larger ones are never loaded
into a single task: they use a slower, fully distributed algorithm that gives the same results.
"""

"""knit: how tightly knit is a large network?

Exact triangle counting and clustering coefficients on Apache Spark, written as
DataFrame functions that use Spark's built-in expressions only.  The package is
split into

- ``sources``   reading tables and edge-list text, and the text/table sinks;
- ``functions`` column expressions shared by several operators;
- ``operators`` graph building blocks (arcs, degrees, ordered neighbor lists,
  triangles, coefficients, components, cores, trusses, estimates);
- ``plans``     ready-made jobs over the follower-network tables;
- ``streaming`` Structured Streaming jobs over the follow change feed and
  edge-list lines.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]

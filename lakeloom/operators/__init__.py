"""DataFrame -> DataFrame building blocks that add semantics beyond a single Spark call."""

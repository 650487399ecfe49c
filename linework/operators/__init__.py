"""DataFrame -> DataFrame operators of the counting, graph and prime jobs."""

"""Reports and jobs over a :class:`~storelens.sources.tables.Store`."""

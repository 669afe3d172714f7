"""storelens: PySpark analytics for an online retail store.

Subpackages: ``sources`` (schemas, readers, CSV parsing), ``functions``
(shared column expressions), ``operators`` (distributed ranking, table
constraints), ``plans`` (reports and jobs over a store) and ``streaming``
(continuous ingestion and daily revenue).  ``storelens.jobs`` runs any job
over a folder of Parquet tables.
"""

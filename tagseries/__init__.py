"""tagseries: extract and prepare plant sensor history and laboratory records with Spark.

The package turns the daily work of a historian/LIMS export desk into Spark jobs:
cut tagged time series into windows, keep only changed values, select and
rename tags, export window files resumably against an export log (in batch or
as a stream), slice and normalise exported series, extract laboratory tables
as ordered CSV chunks, and join controller-block sheets to a lookup sheet.

Layout:

- ``functions``: column expressions (number parsing, tag names from formulas,
  time formats, file-name stamps, quoting).
- ``sources``: readers for Parquet tables, export CSV folders, workbooks and JDBC.
- ``operators``: DataFrame-to-DataFrame building blocks (slices, joins,
  change-only reduction, window grids, ordinals, audits).
- ``sinks``: line rendering and the named-file writer, table writers, workbooks.
- ``plans``: the end-to-end export, extract and join jobs.
- ``streaming``: Structured Streaming forms of the window exports.
- ``queries``: the named queries over a folder of tables, with standard parameters.
"""

__version__ = "0.1.0"

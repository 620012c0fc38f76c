"""maillens: a PySpark engine for studying large mail archives.

It reads raw message files, mbox archives and parsed exports into DataFrames,
cleans their text, builds the who-writes-to-whom graph, ranks correspondents
with PageRank and finds topics with TF-IDF weighted LDA.  Every step is a plain
function over DataFrames or Columns, so steps chain with ``DataFrame.transform``
and run on executors.

Sub-packages:

* ``functions``  Column expressions (text cleaning, header and address parsing,
  the MIME body decoder).
* ``sources``    readers and writers (Parquet tables, CSV exports, EML folders,
  gzipped mbox archives).
* ``operators``  DataFrame operators (graph building, PageRank, row numbering,
  profiles, duplicates, tokens, lemmas, TF-IDF, LDA, sketches).
* ``plans``      whole jobs over an archive folder, one function per query.
* ``streaming``  Structured Streaming versions of the ingest and graph jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]


def _ship_by_value() -> None:
    """Pickle this package's functions by value inside UDFs, so executors run
    them without having the package installed (as ``--py-files`` would)."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()

"""keyline: keyed event streams and changelog tables on Spark.

The library turns logs of keyed records (topics) into DataFrames and offers
the operators that stream processors build on: latest-value tables, as-of,
lookup and interval joins, running aggregates, set-membership folds and
sequence restoration.  Every operator is a plain ``DataFrame -> DataFrame``
function built from Spark's own relational operators, so Catalyst plans it
and it runs the same on a laptop and on a large cluster.

Packages:

* ``keyline.sources``   - fixed schemas, readers for tables, topics and streams
* ``keyline.functions`` - column expressions (tokeniser, wire codecs)
* ``keyline.operators`` - reusable relational operators
* ``keyline.plans``     - batch jobs of the word-count, orders and feed domains
* ``keyline.streaming`` - the same jobs as Structured Streaming queries
"""

__version__ = "0.1.0"

"""scorelake: Spark jobs for national exam results.

The package turns stored lookups of two exam-result websites (an HTML site and a JSON API),
the score feeds exported from earlier crawls and the list of examination boards into published
score tables, and reports on them. Every operator is a function over DataFrames or Columns, so a
pipeline is one Catalyst plan that Spark optimises and distributes.

Subpackages:

* ``functions``  column expressions: accent folding, number parsing, ids, HTML and JSON extraction
* ``sources``    readers of the raw tables and feeds, and the writers that publish tables
* ``operators``  DataFrame operators: conforming, cleaning, crawl-log analysis, reports, models
* ``plans``      end-to-end jobs, one per published table or report, taking a data folder
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"

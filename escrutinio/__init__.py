"""Election-results engine on Spark.

Turns raw election-result feeds (polling-station files, regional workbooks,
municipal pseudo-party tables, stored JSON responses, curated seat sheets)
into one validated star schema: election, territory and party dimensions
plus turnout and vote facts at every territorial level.

Subpackages:

* ``functions``  - column expressions used by every job (code padding,
  label normalisation, number and date parsing).
* ``operators``  - reusable ``DataFrame -> DataFrame`` steps (roll-ups over
  the territorial hierarchy, dense ids, first-row-per-key, closures, rule
  counting).
* ``sources`` / ``sinks`` - readers for landing areas and writers for the
  published star.
* ``plans``      - the jobs themselves, one function per published table or
  report, each taking ``(spark, root)`` where ``root`` holds the input tables.
* ``streaming``  - election-night running totals over landing files.
"""

__version__ = "0.1.0"

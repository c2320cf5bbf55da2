"""Spark jobs for cleaning up a member's contact list.

The library turns raw exports (inbox messages, contacts, uploaded URL lists,
recorded removal attempts and saved people-search pages) into the answers a
cleanup service needs: who sent repeated messages that were never answered,
which profiles a search found, what the per-URL status ledger holds, and what
each removal run achieved.  Everything is a DataFrame transformation that
Spark plans, partitions and shuffles; nothing is collected to the driver.

Layout:

* ``functions``  column expressions (names, URLs, statuses, outcomes)
* ``operators``  DataFrame -> DataFrame building blocks
* ``sources``    readers and writers (tables, CSV exports, HTML pages, ledger)
* ``plans``      runnable jobs taking ``(spark, data_dir)``
* ``streaming``  incremental versions of the ledger, run, profile and summary jobs
* ``schemas``    table schemas and the constants the rules share
* ``session``    recommended settings and the shared work folder

``python -m inboxsweep JOB --data DIR`` runs any job from the command line.
"""

__version__ = "0.1.0"

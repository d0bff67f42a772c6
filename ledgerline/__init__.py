"""ledgerline: retail-banking analytics on Apache Spark.

The library answers a bank customer-service department's questions over its
tables (cities, branches, employees, customers, accounts, bank cards, card
transactions, counterparts, feedback and service requests):

* ``operators.reports``, ``operators.views`` and ``operators.lookups`` are
  read-only reports expressed with the DataFrame API;
* ``operators.routines`` answers batches of parameterised lookups in one join;
* ``operators.quality`` audits every declared table rule;
* ``operators.posting`` and ``operators.writes`` apply business rules to
  batches of commands and produce new table snapshots;
* ``streaming`` posts card transactions as they arrive;
* ``sources`` reads tables, INSERT-text dumps and writes clustered layouts;
* ``plans.jobs`` wires all of the above into runnable jobs over a folder of
  Parquet tables.
"""

__all__ = ["session", "schema"]

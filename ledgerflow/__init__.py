"""ledgerflow: operational business reports and table jobs written as Spark DataFrame plans.

Subpackages:
  functions  - column expressions for integer arithmetic, text, date and decimal rules
  operators  - reusable plan patterns: top-k, ranking, anti-joins, table changes, audits, ordered admission
  sources    - declared table schemas and readers
  plans      - the reports, lookups and batch jobs of each domain
  streaming  - continuous versions of the ingestion and request jobs
"""

__version__ = "0.1.0"

"""strata: a layered (bronze, silver, gold) sales warehouse built on Spark DataFrames.

Raw CRM and ERP extracts land as typed bronze tables, are cleaned and conformed into
silver tables, and are modelled as a star schema (two dimensions and a fact) in gold.
Data-quality checks, profiles and sales reports run over every layer.

Subpackages:

* ``strata.functions``  column expressions: text normalisation, code decoding, date and
  amount repair, key alignment.
* ``strata.operators``  reusable DataFrame operators: latest row per key, version
  history, gap-free surrogate keys, skew-aware lookups, quality checks and profiles.
* ``strata.sources``    bronze readers, the delivered-file line parser and the versioned
  table store.
* ``strata.plans``      the warehouse itself: silver and gold transforms, reports, checks
  and the load jobs.
* ``strata.streaming``  Structured Streaming versions of the sales ingest and the
  latest-customer table.
"""

__version__ = "0.1.0"

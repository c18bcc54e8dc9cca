"""Daily revenue and payer reporting on Spark.

The package builds one purchase ledger from store transactions, diamond legs
and gift subscriptions, derives per-user pay days, and from them the payer
lifecycle and revenue segment reports. It then lines the report metrics up
with date-headed report grids, held as tables of cells, and refreshes the
recent period while keeping earlier history.

Every job is a DataFrame -> DataFrame function; nothing is collected to the
driver except small control values such as a list of months to write.
"""

DEFAULT_AS_OF = "2024-06-15"

# Part of every persisted job folder's key: a new version never resumes or
# reuses output written by an older one.
__version__ = "0.1.0"

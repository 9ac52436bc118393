"""paystream: card-payment stream analytics on Spark.

From raw JSON payment messages the library keeps a validated, deduplicated
ledger, counts messages per second by country, authentication method and
amount band, and answers the monitoring reports over both tables.  Every
function takes and returns DataFrames (or Columns), so the same code runs in
batch and inside Structured Streaming micro-batches.
"""

from paystream.session import configure_session

__all__ = ["configure_session"]

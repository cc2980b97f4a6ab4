"""Transit data warehouse on Spark.

Cleans raw ticketing, fleet and telemetry extracts, loads a star schema with
type 1 and type 2 dimensions and point-in-time fact keys, aggregates vehicle
telemetry into five-minute windows (batch or Structured Streaming), checks the
warehouse's integrity and answers revenue, demand, payment, speed and
occupancy questions. Every step is a DataFrame transformation that Catalyst
plans and executors run; nothing fact-sized passes through the driver.
"""

__all__ = ["schemas", "session"]

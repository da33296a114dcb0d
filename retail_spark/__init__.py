"""Retail data jobs on Spark.

The package answers the questions a grocery web shop asks of its database --
catalog search and upkeep, saved carts, stock checks, all-or-nothing checkout,
order reports and account upkeep -- for whole tables of requests at once,
as DataFrame plans that Catalyst can optimize and a cluster can scale out.

Layout:

* ``sources``    -- typed table scans, the legacy JSON order archive, sinks.
* ``functions``  -- column expressions shared by the operators (parsing,
  text matching, formatting, hashing).
* ``operators``  -- DataFrame-in / DataFrame-out operators, grouped by area.
* ``plans``      -- end-to-end jobs: read the shop tables from a folder,
  run operators, write the next tables, return the result.
* ``streaming``  -- Structured Streaming versions of the cart, checkout and
  order-status flows.
"""

__version__ = "0.1.0"

"""vitrina: Spark jobs for a shop that sells individually tracked phones.

The package turns the shop's stored tables (units, images, sales, sale lines,
stock movements, customers, staff accounts, suppliers) and its request logs
(write requests, read requests, exchange-rate polls) into reports, inventory
answers, validated table changes and exchange quotes.  Everything is a
DataFrame-to-DataFrame function, planned by Catalyst and run on executors.

Sub-packages:

* ``sources``   - table schemas, table loading, request-log decoding.
* ``functions`` - Column expressions (number formatting, coercion, text rules).
* ``operators`` - reusable relational building blocks (first row per group,
                  paged top-k per signature, n-gram text matching, id
                  assignment, claim rounds for order-dependent acceptance).
* ``plans``     - the jobs themselves, one module per business area.
* ``streaming`` - Structured Streaming versions of the landing and posting jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

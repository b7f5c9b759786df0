"""bracketry: keep range-derived price columns correct as a product catalogue changes.

The library applies inserts, updates and deletes to large tables as DataFrame
transformations, matches each touched row to the tax bracket whose closed price
range holds it, and computes tax and final price in exact decimal arithmetic.
Changes can come as one statement, as an ordered change log, as price lists and
bulk actions, or as a stream.  Review jobs report before/after differences,
stale stored values and bracket-edge prices.

Sub-packages:

* ``sources``   -- declared-schema reads and versioned table publishing.
* ``functions`` -- column expressions: money arithmetic, text folding, time.
* ``operators`` -- DataFrame -> DataFrame building blocks (range join,
  mutations, pricing, change-log replay, review, validation, sketches).
* ``plans``     -- named end-to-end jobs over a folder of tables.
* ``streaming`` -- Structured Streaming jobs over change records and feeds.
"""

__version__ = "0.1.0"

"""Reusable DataFrame-to-DataFrame operators.

* ``windows``    -- parallel global row numbers and moving averages, running totals, newest per key
* ``relational`` -- size-checked broadcast, unions, any-of-keys join, top-k with NULL placement
* ``changes``    -- change-log snapshots, snapshot diffs, upserts, type 1 and hybrid type 2 merges
* ``quality``    -- not-null, uniqueness and contract checks that return violations
* ``masking``    -- role-dependent column masks
"""

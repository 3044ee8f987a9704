"""DataFrame transformations. Operators do not read input files or publish tables.

Trips are aggregated as early as possible into one of two compact forms that most operators accept:

* *hourly counts*, ``(..., hour_start, trips)``, whose size depends on the zones and date range;
* *value counts*, ``(..., value, n)``, with one row per distinct value of a measure.

Both use map-side partial aggregation before the shuffle, so data skew toward one zone, hour or
value adds no extra cost.

Most operators are lazy. Those that reuse an intermediate result checkpoint it eagerly, and those
that join a lookup table to trips check its size when called.
"""

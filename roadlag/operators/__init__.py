"""DataFrame-to-DataFrame transformations. They do not reference table names or publish output.

Reports can be arbitrarily skewed by route, shape, way, stop or feed, so work on those keys
is pre-aggregated or split (see `skew`). A run is one vehicle on one trip with at most one report per
timestamp, so its size is bounded by duration rather than data volume, and windows can safely partition by run.
"""

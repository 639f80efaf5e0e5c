"""Dashboard reports: demand over time, geography, revenue and zone graph analytics.

`trips` are rows of Silver or the staging table, and `zones` are rows of the zone dimension. Trips are always
aggregated before any join or window, so high-volume zones or days don't cause data skew.
The reports listed in `plans.dashboards` also accept the stored pre-aggregated totals in place of `trips`.
"""

"""Labour market statistics from annual employment links and monthly job movements.

Links are a stock and movements are a flow, with different definitions, so they are reported side by side and never
merged into one series. The data is heavily skewed (one municipality can account for a third of the rows), so records
are always aggregated before any window or join.
"""

"""DataFrame-to-DataFrame operators: cleaning, gates, profiling, RFM, segments,
statistics, insights, chart data and point-in-time snapshots."""

"""flightlog: Spark jobs for balloon telemetry logs.

Raw observation lines relayed by ground observatories are parsed, validated,
unit-resolved and repaired into typed observations; flight statistics,
reports, exports, quality checks, streaming jobs and a key/value table
workflow are built on top, all as DataFrame plans that Spark distributes.
"""

__all__ = ["session"]

"""Transformations that take DataFrames and return DataFrames or fitted models.

By topic:
    Quality: ``coercion``, ``quality_rules``, ``quality``, ``duplicates``, ``cleaning``.
    Features: ``features``, ``timeseries``, ``time_frames``, ``imputation``.
    Profiling: ``profiling``, ``sketches``.
    Detection: ``rules``, ``zscore``, ``refit``, ``forest`` with ``trees``, ``detectors``.
    Root cause analysis: ``root_cause``, ``episodes``, ``runs``.
    Reporting: ``star``, ``panels``, ``run_report``.
    Test data: ``scenarios``, ``faults``.

Utilities for distributed execution:
    Ordered processing: ``blocks``, ``rolling``, ``streaks``.
    Exact percentiles: ``binning``, ``quantiles`` per group, ``histogram`` for model constants.
    Skewed keys and exact sampling: ``joins``, ``sampling``.

Most operators are lazy. Those that fit a model, compute block boundaries, draw an exact sample or
collect join statistics eagerly run small Spark jobs.
"""

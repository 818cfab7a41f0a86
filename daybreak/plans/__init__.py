"""End-to-end pipelines composed from operators: backtests, parameter sweeps and searches."""

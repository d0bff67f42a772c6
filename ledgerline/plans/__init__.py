"""Job plans: runnable jobs, snapshot publishing and the report pack."""

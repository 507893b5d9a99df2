"""Job plans: round loops, named input tables, end-to-end jobs and ready-made analyses."""

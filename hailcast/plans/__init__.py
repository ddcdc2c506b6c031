"""Multi-step jobs: loading exports into the warehouse, training, forecasting, dashboards."""

"""Analytical jobs: KPIs, retention, rankings, marts, warehouse loads and approximations."""

"""Dashboard KPIs, rankings and heatmaps derived from the marts."""

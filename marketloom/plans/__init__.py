"""End-to-end jobs: load a delivery, export the reports, publish the dashboard."""

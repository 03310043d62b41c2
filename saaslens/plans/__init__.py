"""The jobs: staging, marts, business metrics, data-quality reports and EDA."""

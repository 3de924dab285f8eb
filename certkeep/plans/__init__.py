"""Multi-stage pipelines over a single store: daily run, audit, publishing and replay."""

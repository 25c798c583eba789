"""Batch jobs that load source data into a store. Each can be safely interrupted at any point and rerun."""

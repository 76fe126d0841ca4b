"""Extract readers, and atomic writers that never leave a partial table when a job is interrupted."""

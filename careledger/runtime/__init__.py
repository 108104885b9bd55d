"""What the jobs need from the cluster: a session, shared working storage, size estimates and concurrency."""

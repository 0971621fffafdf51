"""DataFrame-to-DataFrame operators over catalog snapshots and definition files."""

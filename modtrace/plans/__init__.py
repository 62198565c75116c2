"""Jobs: the link, defect report, reject export, replication and schedules."""

"""Writers: keyed snapshots and upserts, JSON records, the partitioned lake, warehouse appends."""

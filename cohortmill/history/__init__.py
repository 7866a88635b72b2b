"""Result history: corrections, point-in-time snapshots, the date-partitioned archive and profile history."""

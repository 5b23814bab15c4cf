"""Where the lake writes: write-once, overwrite, partition overwrite, staged publish, append."""

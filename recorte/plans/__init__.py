"""Extract planning: predict an extract's selected periods, reads, writes and failures without running it."""

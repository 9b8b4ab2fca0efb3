"""Multi-step jobs: landing, layer refreshes, keyed rebuilds, exports, merges."""

"""DataFrame -> DataFrame operators over decoded events and their deltas."""

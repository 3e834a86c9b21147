"""Graph analysis of trips: flows and paths between zones, and the trip sequences cabs drive."""

"""Customer analytics: profiles, retention and contact journeys."""

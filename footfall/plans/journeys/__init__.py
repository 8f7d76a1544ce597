"""User journey analysis: sessions, page transitions and sign-up conversion."""

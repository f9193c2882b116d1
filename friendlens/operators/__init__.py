"""DataFrame-to-DataFrame operators: profiles, friendships, visits, graphs."""

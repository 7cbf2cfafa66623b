"""Apply a postal change-of-address feed to member records."""

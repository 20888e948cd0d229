"""DataFrame -> DataFrame operators; each handles every user in one job."""

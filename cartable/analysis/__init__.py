"""Reports on how the social position index (IPS) of schools relates to enrolment, classes and geography."""

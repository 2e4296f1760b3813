"""Feeds for the learning management system (LMS): courses, enrolments and parent observers."""

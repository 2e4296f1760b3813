"""Attendance: school days, lessons, rolls, absences and timetable consistency checks."""

"""Relief (substitute) teacher jobs: parse the organiser's XML files, store reliefs and generate emails."""

"""Column expressions. All are built-ins that behave the same in any session time zone, with ANSI mode on or off."""

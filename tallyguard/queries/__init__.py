"""Every job and report as a function of a session and the folder of an extract.

Each returns a DataFrame. Those that store tables do so in a new lakehouse in scratch space; to
keep the tables, call the functions they are made of with a `Lakehouse` of your own.
"""

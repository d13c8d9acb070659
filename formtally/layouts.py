"""Vendor registration form fields and the file layouts used to deliver quality-checked registrations."""

# Headers of a returned registrations file, in file order. The misspellings are part of the format.
RETURNS_LAYOUT = (
    "Batch_Name",
    "Citizenship",
    "AGE",
    "FullDOB",
    "DOBmm",
    "DOBdd",
    "DOByy",
    "FirstName",
    "MiddleName",
    "LastName",
    "Suffix",
    "FullHomePhone",
    "HomeAreaCode",
    "HomePhone",
    "FullCurrentStreetAddress",
    "CurrentStreetAddress1",
    "CurrentStreetAddress2",
    "CurrentCity",
    "CurrentState",
    "CurrentZip",
    "FullMailingStreetAddress",
    "MailingAddress1",
    "MailingAddress2",
    "MailingCity",
    "MailingState",
    "MailingZip",
    "Race",
    "Party",
    "Gender",
    "FullDateSigned",
    "DateSignedmm",
    "Datesigneddd",
    "Datesignedyy",
    "FullMobilePhone",
    "MobilePhoneAreaCode",
    "MobilePhone",
    "EmailAddress",
    "Batch_ID",
    "County",
    "PreviousCounty",
    "Vote Mail",
    "Voulnteer",
    "License",
    "PreviousName",
    "FullPreviousStreetAddress",
    "PreviousStreetAddress1",
    "PreviousStreetAddress2",
    "PreviousCity",
    "PreviousState",
    "PreviousZip",
    "Former County",
    "BadImage",
    "Date",
    "QC_I",
    "IC",
    "ICS",
    "ICZ",
    "IMS",
    "IMZ",
    "IPS",
    "IPZ",
    "ECS",
    "EMS",
    "EPS",
    "CIS",
    "CZIS",
    "MZIS",
    "PZIS",
    "CZIC",
)

# Headers of a checked records file: the returns layout with two columns excluded.
CHECKED_LAYOUT = tuple(
    header for header in RETURNS_LAYOUT if header not in ("Vote Mail", "Former County")
)

# Quality flags. i = included, e = exists, zis = ZIP in state, zic = ZIP in county;
# c, m, p = current, mailing, previous address; s = state, z = ZIP; ic = county included.
QUALITY_FLAGS = (
    "ics",
    "icz",
    "ims",
    "imz",
    "ips",
    "ipz",
    "ic",
    "ecs",
    "ems",
    "eps",
    "czis",
    "mzis",
    "pzis",
    "czic",
)

# Defined by the file format but never set by any quality check.
UNSET_FLAG = "cis"

# Header-to-column mapping for composite fields built from separately entered values.
FULL_FIELDS = {
    "FullCurrentStreetAddress": "current_street",
    "FullMailingStreetAddress": "mailing_street",
    "FullPreviousStreetAddress": "previous_street",
    "FullHomePhone": "home_phone",
    "FullMobilePhone": "mobile_phone",
    "FullDOB": "birth_date",
    "FullDateSigned": "signed_date",
}

# Columns for each address type: street line 1, street line 2, city, state and ZIP code.
ADDRESS_COLUMNS = {
    "current": (
        "currentstreetaddress1",
        "currentstreetaddress2",
        "currentcity",
        "currentstate",
        "currentzip",
    ),
    "mailing": (
        "mailingaddress1",
        "mailingaddress2",
        "mailingcity",
        "mailingstate",
        "mailingzip",
    ),
    "previous": (
        "previousstreetaddress1",
        "previousstreetaddress2",
        "previouscity",
        "previousstate",
        "previouszip",
    ),
}
PHONE_COLUMNS = {
    "home_phone": ("homeareacode", "homephone"),
    "mobile_phone": ("mobilephoneareacode", "mobilephone"),
}
DATE_COLUMNS = {
    "birth_date": ("dobmm", "dobdd", "dobyy"),
    "signed_date": ("datesignedmm", "datesigneddd", "datesignedyy"),
}


def column_of(header: str) -> str:
    """Return the DataFrame column name for a file header."""
    if header == "Date":
        return "keyed_date"
    return FULL_FIELDS.get(header, header.lower().replace(" ", "_"))


_DERIVED_COLUMNS = {"batch_name", UNSET_FLAG, *QUALITY_FLAGS, *FULL_FIELDS.values()}

# Headers and column names of the 46 fields entered by the vendor.
VENDOR_HEADERS = tuple(
    header for header in RETURNS_LAYOUT if column_of(header) not in _DERIVED_COLUMNS
)
VENDOR_COLUMNS = tuple(map(column_of, VENDOR_HEADERS))

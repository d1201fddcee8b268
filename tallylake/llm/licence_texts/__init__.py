"""Full texts of licences by SPDX identifier."""
